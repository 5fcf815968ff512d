"""Split the wide feed into the seven normalised tables and keep those tables up to date."""
