"""Contagion risk between customers who back each other's limits or share a contract."""
