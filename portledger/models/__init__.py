"""Inference on enriched lines: entity resolution, imputation, forecasting and segmentation."""
