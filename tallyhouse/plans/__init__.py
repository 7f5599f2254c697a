"""End-to-end pipelines that read a folder of source files and write their results."""
