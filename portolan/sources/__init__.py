"""Inputs, file sinks, warehouse tables, snapshots and the shared work folder."""
