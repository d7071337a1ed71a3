"""The models (staging, team rows, marts) and the analytical reports."""
