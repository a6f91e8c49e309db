"""Schedulable batch jobs. Each reads an input directory and updates an output directory."""
