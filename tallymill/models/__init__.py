"""Model-fitting jobs: classification, segmentation, estimation, forecasting, scoring and entity resolution."""
