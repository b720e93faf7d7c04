"""Team, tournament and match schedule reports built from dimension and fact tables."""
