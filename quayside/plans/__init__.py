"""End-to-end jobs: load, normalise, copy, export, protect and audit."""
