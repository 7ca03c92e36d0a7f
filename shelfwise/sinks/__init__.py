"""Writers: zones for raw and cleaned copies, warehouse tables, text files."""
