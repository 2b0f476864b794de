"""Dashboard views and the jobs that deliver them."""
