"""Readers and writers: table folders, raw batch files, reports and scored outputs."""
