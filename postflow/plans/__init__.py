"""Complete jobs and reports.  Each public function takes ``(spark, data_dir)``,
reads the Parquet tables ``<data_dir>/<name>.parquet`` it needs and returns a
DataFrame; jobs that maintain tables or folders write under the session's
checkpoint folder and return what they wrote, read back."""
