"""The five views and the other dashboard panels."""
