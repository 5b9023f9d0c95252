"""Model training and scoring on the input feeds."""
