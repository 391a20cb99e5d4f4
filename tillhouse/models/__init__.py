"""Forecasting, recommendation and segmentation models trained on sales and stock data."""
