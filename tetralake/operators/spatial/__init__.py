"""Spatial joins, neighbour searches and clustering over planar geometries."""
