"""Named end-to-end queries over a folder of tables."""
