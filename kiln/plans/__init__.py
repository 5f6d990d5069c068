"""The jobs: one function per job, each reading a folder of Parquet tables."""
