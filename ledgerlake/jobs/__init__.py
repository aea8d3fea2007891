"""Entry points that load and maintain warehouse tables. Each is safe to rerun after a failure."""
