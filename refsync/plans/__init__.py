"""Jobs over the landed tables: ``imports`` (staging, review, publication), ``checks``
(reports on deliveries, layers and histories) and ``accounts``. Each job takes
``(spark, data_folder)``, the folder holding one Parquet file per table, and returns its
result as a DataFrame; ``plans/sql`` holds reference SQL for jobs whose result SQL states."""
