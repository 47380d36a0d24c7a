"""Statistical models of delay and traffic.

Flights are pre-aggregated into weighted rows or sums before a model is fitted, so that training
iterations do not rescan them. Only model parameters are collected to the driver.
"""
