"""The supplier's codes for media types, image attributes and download directories."""

# Media type codes used in the asset registry.
MARKETING_TEXT = 4
KEY_SELLING_POINTS = 5
BOX_CONTENTS = 10
DATA_SHEET = 11
USER_MANUAL = 12
QUICK_START_GUIDE = 13
PRODUCT_FEATURES = 14
IMAGE = 15

# Source directory for each media type delivered as XML.
XML_DIRECTORIES = {
    MARKETING_TEXT: "MARKETING_TEXT",
    KEY_SELLING_POINTS: "KEY_SELLING_POINTS",
    BOX_CONTENTS: "WHATS_IN_THE_BOX",
    PRODUCT_FEATURES: "PRODUCT_FEATURES",
}
XML_TYPES = tuple(XML_DIRECTORIES)

# Source directory for each downloadable media type, and the default file extension.
# Directory names match the supplier's spelling.
DOWNLOAD_DIRECTORIES = {
    DATA_SHEET: "PRODUCT_DATA_SHEET",
    USER_MANUAL: "USER_MANUAL",
    QUICK_START_GUIDE: "QUICK_START_GUID",
}
DOWNLOAD_EXTENSION = ".pdf"

# IDs of the attributes required to display an image asset.
IMAGE_ATTRIBUTES = {"width": 3, "height": 4, "weight": 7, "imageid": 8}

# Widths, in pixels, of the thumbnails required for a gallery image.
THUMBNAIL_WIDTHS = {"s200": 200, "p75": 75}

# Maximum asset ID length accepted by the content store, in characters.
MAX_GUID_LENGTH = 36

# Name of the main specification row that holds a product's category.
CATEGORY_NAME = "Category"
