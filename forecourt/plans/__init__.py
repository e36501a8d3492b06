"""Main batch jobs: data cleaning, scaled dataset generation, and the model and city reports."""
