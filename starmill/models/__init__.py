"""Models trained on warehouse data: segmentation, repeat purchase prediction, forecasting and recommendations."""
