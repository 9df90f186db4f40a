"""End-to-end jobs for a scheduler to call. Each is safe to interrupt and rerun at any point."""
