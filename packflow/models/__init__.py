"""Predictive models trained on fleet data using only aggregations."""
