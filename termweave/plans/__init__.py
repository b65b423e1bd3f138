"""End-to-end search plans, composed from the operators."""
