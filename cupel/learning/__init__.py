"""Models trained on warehouse data. Predictive models train on data before a cutoff so they can be evaluated on later data."""
