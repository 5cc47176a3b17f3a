"""End-to-end jobs. Each query function takes a SparkSession and the folder of
input tables and returns a DataFrame; jobs that write files take output paths."""
