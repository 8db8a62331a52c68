"""End-to-end batch jobs that read inputs, log metrics and write outputs."""
