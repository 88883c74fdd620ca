"""Readers and writers for topics, rating files, titles and the rollup store."""
from reelflow.sources.store import JdbcRollupStore, ParquetRollupStore, conform_stored, merge_rows
from reelflow.sources.tables import read_table
from reelflow.sources.titles import parse_title_lines, read_title_file, rest_of_line_titles
from reelflow.sources.topic import FolderTopic, KafkaTopic, payload_text

__all__ = [
    "FolderTopic",
    "JdbcRollupStore",
    "KafkaTopic",
    "ParquetRollupStore",
    "conform_stored",
    "merge_rows",
    "parse_title_lines",
    "payload_text",
    "read_table",
    "read_title_file",
    "rest_of_line_titles",
]
