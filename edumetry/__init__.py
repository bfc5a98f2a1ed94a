"""edumetry: learning analytics on Spark DataFrames.

The package profiles large logs of students' answers, grades and diagnoses
practice submissions in bulk, scores per-skill mastery, recommends next
questions, builds leakage-aware features and trains correctness models with
MLlib. Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``edumetry.plans`` read a folder of Parquet tables and compose them.
"""

__version__ = "0.1.0"
