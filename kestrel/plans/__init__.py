"""Whole batch jobs. Every public job takes ``(spark, data_dir)``, reads the
raw tables of that folder and returns a DataFrame."""
