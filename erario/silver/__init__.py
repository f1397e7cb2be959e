"""The silver layer: cleaned staging tables and a star schema of 15 dimensions and 3 fact tables."""
