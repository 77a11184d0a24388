"""Readers of the raw inputs and writers of the datasets the jobs produce."""
