"""Domain jobs built from the generic operators: cleaning, warehouse, views, reports, model."""
