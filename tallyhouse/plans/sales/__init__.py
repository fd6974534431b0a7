"""Revenue, product and customer reports for a web shop."""
