"""Test data for migration rehearsals: subsets, copies with injected defects, synthetic exports."""
