"""Taxi trips: demand, fares, validation and models."""
