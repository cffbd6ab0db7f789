"""Readers, writers and tables on shared storage. Paths can be any URI that Spark can access."""
