"""Readers that flatten a workbook file into raw records. Values are parsed downstream in Spark."""
