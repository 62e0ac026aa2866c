"""Report and model jobs built from the operators.

Report functions take the feature store (or cleaned rows) as a DataFrame;
the job functions in ``tripsight.plans.jobs`` take ``(spark, data_dir)``
and build their inputs from the tables in that folder.
"""
