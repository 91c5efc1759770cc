"""Railway indicators: monthly facts per road, reference dictionaries, and reports."""
