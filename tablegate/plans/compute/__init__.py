"""Jobs for user-defined functions, word counts, and model training and scoring."""
