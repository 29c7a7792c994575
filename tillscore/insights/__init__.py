"""Supplementary scorecard analyses for staff coaching, store comparison and shift planning."""
