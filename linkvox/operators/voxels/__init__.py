"""Operators for 3-D scans: labels, neighbourhoods, filters and connected regions.

A *voxel table* has the columns `(volume_id, x, y, z, value)`. Coordinates are non-negative, values range
from 0 to 255, a null value marks a missing voxel, and multiple rows for one voxel are duplicates that count once.
"""
