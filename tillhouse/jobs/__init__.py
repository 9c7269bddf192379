"""Jobs that keep the warehouse tables up to date. Each is safe to retry after a failure."""
