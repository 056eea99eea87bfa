"""Incremental versions of the jobs over append-only streams of export rows."""
