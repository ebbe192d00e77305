"""Reusable DataFrame operators: latest version per key, ranking within groups, profiling,
parent-pointer walks and change history."""
