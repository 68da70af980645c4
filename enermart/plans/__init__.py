"""End-to-end jobs: each builds one table, check or report from the raw captures."""
