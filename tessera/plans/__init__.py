"""End-to-end jobs over a folder of parquet tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; jobs with side outputs also write to the
store folder (see :mod:`tessera.sources.store`).
"""
