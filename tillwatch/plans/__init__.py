"""Named queries and jobs. Each takes a SparkSession and an input folder, and returns a DataFrame.

Plans that write tables accept a `warehouse`, which defaults to a new warehouse in the scratch space.
The `sql` folder contains the equivalent plain SQL for each plan with an exact result.
"""
