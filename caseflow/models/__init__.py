"""Predictive models trained on the task log."""
