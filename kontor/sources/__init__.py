"""Reading the warehouse tables and the stores this library writes."""
