"""Dashboard tables and drill-downs on top of the models."""
