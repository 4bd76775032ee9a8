"""Entry points that expose every job and report as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the five input tables (see ``sources.tables``). Queries that write output use a new directory
in the shared scratch space; call the job in ``plans`` or ``streaming`` directly to choose the output directory.
"""
