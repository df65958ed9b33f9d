"""Jobs for CSV uploads to an object store: typed loads, inventories, schema drift and run completeness."""
