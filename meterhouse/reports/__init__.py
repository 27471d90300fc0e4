"""Demand, revenue and tipping reports over the trip facts."""
