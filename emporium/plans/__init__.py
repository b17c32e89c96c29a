"""The shop's layer tables, marts, checks and reports, composed from the operators."""
