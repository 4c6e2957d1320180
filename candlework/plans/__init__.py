"""Jobs over a folder of tables: each function takes (spark, tables_dir),
reads the tables it needs and returns its result as a DataFrame. Where the
result can be stated in SQL, a top-level constant beside the job holds that
SQL over the same tables, used as an independent check."""
