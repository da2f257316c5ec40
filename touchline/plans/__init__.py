"""End-to-end jobs that orchestrate the warehouse layers."""
