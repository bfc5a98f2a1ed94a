"""Jobs: each reads a folder of Parquet tables and composes operators into one result.

Every job takes ``(spark, source_dir)`` and returns a DataFrame; jobs that
write results put them in a fresh folder under the session's checkpoint
directory (see ``edumetry.session.run_folder``).
"""
