"""What this package's queries return, stated in DuckDB's SQL. The tests compare the two."""

ARCHIVE_SOURCE_TAGS = """
SELECT archive, array_to_string(string_split(archive[:-5], '-')[:2], '-') AS source_tag
FROM registry_archives WHERE archive LIKE '%.zip' AND archive NOT LIKE '%/%'
"""
