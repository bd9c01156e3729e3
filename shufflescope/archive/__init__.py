"""Label repair, scaling curves and run comparisons for the archived run tables of past campaigns."""
