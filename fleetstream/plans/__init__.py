"""Ready-made queries over a folder of tables.

Each function takes (spark, folder) and returns a DataFrame. `folder` holds
the Parquet tables raw_reports, stage_messages and index_documents.
"""
