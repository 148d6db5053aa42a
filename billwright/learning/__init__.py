"""Machine learning models that supplement the rules for suppliers, VAT rates, item lines and layouts."""
