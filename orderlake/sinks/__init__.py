"""Writers: topic publishing, warehouse tables and keyed table upserts."""
