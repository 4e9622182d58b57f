"""User-level reports and jobs built from the operators."""
